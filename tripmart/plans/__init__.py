"""Runs over a folder of deliveries: in-memory queries, writing jobs and warehouse refreshes."""
