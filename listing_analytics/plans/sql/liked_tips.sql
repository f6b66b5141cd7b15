-- needs: tips
SELECT src_file, src_line, business_id, likes FROM tips WHERE likes > 2
