-- The raw layer holds every quote row unchanged, repeats included.
SELECT seq, symbol, ts, open, high, low, close, volume, batch_id, received_at FROM quotes
