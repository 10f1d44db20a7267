"""Warehouse writers: the star schema's tables, reloads bound by name, the
validated star load, and reloads of tables in external databases."""
