-- needs: business
WITH l AS (SELECT business_id,
  regexp_replace(string_split(full_address, chr(10))[-1], '\s+$', '') AS last_line FROM business)
SELECT business_id, nullif(regexp_extract(last_line, ' ([0-9]{5})$', 1), '') AS postal_code FROM l
