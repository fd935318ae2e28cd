-- Stream-search title per distinct raw title.
SELECT name,
       trim(regexp_replace(
           regexp_replace(
               replace(replace(replace(replace(name, '™', ''), '®', ''), '(R)', ''), '(TM)', ''),
               '(?i)[:(]\s*\d{4}\s*(Edition|Update)?\s*[)]?', '', 'g'),
           '(?i)\s*:\s*(Definitive|Ultimate|GOTY|Standard|Deluxe|Gold|Collector''s|Anniversary|Remastered|Legacy|Founder''s)(\s+(Edition|Version|Pack))?$',
           '', 'g'), E' \t\n\r') AS clean_name
FROM (SELECT DISTINCT name FROM snapshot_history WHERE name IS NOT NULL)
