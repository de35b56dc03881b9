"""DataFrame -> DataFrame operators: loads, KPIs, marts, quality rules, dashboards."""
