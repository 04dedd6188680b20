SELECT * EXCLUDE (batch_date) FROM trailers_history
