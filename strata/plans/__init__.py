"""Jobs of the warehouse: raw loads, detail tables, reports, profiles, catalog and search."""
