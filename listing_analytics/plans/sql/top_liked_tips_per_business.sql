-- needs: tips
SELECT business_id, rank::INTEGER AS rank, src_file, src_line, user_id, likes, text FROM (
  SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY likes DESC, src_file, src_line) AS rank
  FROM tips WHERE business_id IS NOT NULL) WHERE rank <= 3
