SELECT * FROM line_fulfilment
