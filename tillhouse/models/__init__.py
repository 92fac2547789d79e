"""The dimensional model: typed staging views, SCD Type 2 snapshots, dimensions, facts and the payment quarantine."""
