"""DataFrame -> DataFrame models: staging, sales, tickets, extraction, support, reports."""
