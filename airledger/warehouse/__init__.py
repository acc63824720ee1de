"""ETL steps that load source data through staging into dimension, fact and quarantine tables."""
