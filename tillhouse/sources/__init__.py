"""Data access for ERP feeds, API pages and warehouse tables."""
