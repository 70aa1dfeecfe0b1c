SELECT s.*, week, label FROM scorecard s JOIN scorecard_digest USING (country)
