"""The warehouse's loaded tables as one bundle of lazy DataFrames."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from otiflake.operators import dims, loads
from otiflake.sources.tables import Inputs

FACT_FIELDS = [
    "orders", "order_lines", "promises", "shipments", "shipment_lines", "events",
    "customers", "products", "carriers", "warehouses", "lanes", "service_levels",
]


class Facts:
    """Dimensions and facts in business-key form, as the loads leave them.

    Built either from given DataFrames (``Facts(orders=..., ...)``) or by
    :func:`load_facts`, which derives each table from the staging drops on
    first access.
    """

    def __init__(self, **tables: DataFrame):
        unknown = set(tables) - set(FACT_FIELDS)
        if unknown:
            raise KeyError(f"unknown tables {sorted(unknown)}")
        self.__dict__.update(tables)

    def fact_tables(self) -> dict[str, DataFrame]:
        return {
            "fact_orders": self.orders,
            "fact_order_lines": self.order_lines,
            "fact_promises": self.promises,
            "fact_shipments": self.shipments,
            "fact_shipment_lines": self.shipment_lines,
            "fact_tracking_events": self.events,
        }

    def tables(self) -> dict[str, DataFrame]:
        return {f: getattr(self, f) for f in FACT_FIELDS}


class LoadedFacts(Facts):
    """Facts derived from staging drops, each built on first access."""

    def __init__(self, inputs: Inputs, reprocess_days: int = 3, preserve_names: bool = False):
        super().__init__()
        self._in = inputs
        self._r = reprocess_days
        self._keep = preserve_names

    @cached_property
    def orders(self) -> DataFrame:
        return loads.load_orders(self._in.stg_orders, self._in.service_level_master)

    @cached_property
    def order_lines(self) -> DataFrame:
        return loads.load_order_lines(self._in.stg_order_lines)

    @cached_property
    def promises(self) -> DataFrame:
        return loads.load_promises(self._in.stg_promises, self._in.stg_order_lines)

    @cached_property
    def shipments(self) -> DataFrame:
        return loads.load_shipments(self._in.stg_shipments)

    @cached_property
    def shipment_lines(self) -> DataFrame:
        return loads.load_shipment_lines(self._in.stg_shipment_lines, self._in.stg_order_lines)

    @cached_property
    def events(self) -> DataFrame:
        return loads.load_tracking_events(self._in.stg_tracking_events, self._r)

    @cached_property
    def customers(self) -> DataFrame:
        return loads.load_customers(self._in.customer_master, self._in.stg_orders, self._keep)

    @cached_property
    def products(self) -> DataFrame:
        return loads.load_products(self._in.product_master, self._in.stg_order_lines, self._keep)

    @cached_property
    def carriers(self) -> DataFrame:
        return loads.load_carriers(self._in.carrier_master, self._in.stg_shipments, self._keep)

    @cached_property
    def warehouses(self) -> DataFrame:
        return loads.load_warehouses(self._in.warehouse_master, self._in.stg_shipments, self._keep)

    @cached_property
    def lanes(self) -> DataFrame:
        network = dims.build_lane_network(self._in.warehouse_master, self._in.destination_cities)
        return loads.load_lanes(network, self._in.stg_shipments)

    @cached_property
    def service_levels(self) -> DataFrame:
        return loads.service_levels(self._in.service_level_master)


def load_facts(inputs: Inputs, reprocess_days: int = 3, preserve_names: bool = False) -> Facts:
    """Every staged drop applied in ``run_date`` order, foreign keys not enforced.

    Nothing runs until an action; callers that derive several results from
    the same facts should persist or write the tables they reuse.
    """
    return LoadedFacts(inputs, reprocess_days, preserve_names)
