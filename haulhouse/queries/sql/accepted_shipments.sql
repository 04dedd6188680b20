SELECT * EXCLUDE (reason) FROM assessed_shipments WHERE reason IS NULL
