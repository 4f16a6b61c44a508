"""Build and publish the income panel, and derive analyses, rankings and query results from it."""
