-- Sessions per source, campaign and referrer over the whole stream.
SELECT utm_source, utm_campaign, http_referer, count(*)::BIGINT AS sessions
FROM web_sessions GROUP BY utm_source, utm_campaign, http_referer
