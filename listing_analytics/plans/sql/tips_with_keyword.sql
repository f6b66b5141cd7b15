-- needs: tips
SELECT src_file, src_line, business_id, text FROM tips WHERE contains(text, 'bad')
