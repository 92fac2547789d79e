"""Data ingestion: API pages to the lake, lake-to-warehouse loads, backfills and load audits."""
