SELECT * EXCLUDE (batch_date) FROM tender_history
