"""Reading and writing tables: raw deliveries, month-partitioned tables, gold tables, work folders."""
