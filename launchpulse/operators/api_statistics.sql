-- Requests, failed attempts, error rate and cached keys per client platform.
SELECT platform, count(*) AS requests, coalesce(sum(failed_attempts), 0)::BIGINT AS errors,
       CASE WHEN count(*) > 0 THEN coalesce(sum(failed_attempts), 0) * 100.0 / count(*) ELSE 0.0 END AS error_rate,
       count(DISTINCT cached_key) AS cached_keys
FROM api_requests
GROUP BY platform
