-- needs: tips
SELECT * FROM tips
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY src_file DESC, src_line DESC) = 1
