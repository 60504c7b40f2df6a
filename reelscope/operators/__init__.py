"""DataFrame operators: ingest, de-duplication, series grid operators, market
mapping and report shaping."""
