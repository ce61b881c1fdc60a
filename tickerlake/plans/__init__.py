"""Jobs composed from the operators: discovery, ingest, maintenance and reports."""
