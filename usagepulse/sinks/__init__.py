"""Writers for result tables, snapshot tables and exposition text."""
