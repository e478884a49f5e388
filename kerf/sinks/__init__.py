"""Writers for CSV folders, catalog tables and JSON-lines document stores."""
