"""Writers: the partitioned catalog, idempotent appends, per-type tables and exports."""
