WITH $curation
SELECT review_id, sentiment_score, sentiment_label FROM tested JOIN sentiments USING (text)
