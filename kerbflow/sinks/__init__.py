"""Writers for published files and for tables that are updated in place."""
