"""The analytics jobs.  Each module builds DataFrames from a ``FleetData``."""
