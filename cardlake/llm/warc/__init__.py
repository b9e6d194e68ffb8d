"""Web archives in the WARC format."""
