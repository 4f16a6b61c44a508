"""Update totals incrementally with Structured Streaming as files arrive. Late records are never dropped."""
