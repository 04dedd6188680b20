SELECT * RENAME (batch_date AS load_date) FROM tender_history
