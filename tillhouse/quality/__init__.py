"""Data quality tests on the marts, and audits for source data issues that the marts would hide."""
