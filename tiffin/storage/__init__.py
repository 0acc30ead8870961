"""Storage layer: warehouse tables, keyed upserts, the quarantine table and scratch space."""
