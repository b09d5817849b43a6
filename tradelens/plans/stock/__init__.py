"""Item catalogue and stock balance (purchases minus sales) jobs."""
