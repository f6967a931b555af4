"""Batch ingestion: raw text files, CSV deliveries, database extracts, and audits of the message feed."""
