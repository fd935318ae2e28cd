-- Each distinct release text and the midnight it names.
SELECT release_date,
       timezone('UTC', try_strptime(trim(release_date),
                ['%b %d, %Y', '%d %b, %Y', '%B %d, %Y', '%b %Y', '%B %Y', '%Y-%m-%d'])) AS release_ts
FROM (SELECT DISTINCT release_date FROM snapshot_history WHERE release_date IS NOT NULL)
