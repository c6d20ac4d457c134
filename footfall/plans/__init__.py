"""End-to-end ETL jobs: ingest, ledger maintenance, reports and the record store."""
