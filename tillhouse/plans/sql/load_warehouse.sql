SELECT *, 0::BIGINT AS rerun_inserted FROM loaded_tables
