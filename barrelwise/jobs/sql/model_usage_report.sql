SELECT model_ref, CAST(timezone('UTC', requested_at) AS DATE) AS usage_date, count(*) AS calls,
       count(*) FILTER (WHERE error IS NOT NULL) AS failed_calls,
       CAST(sum(coalesce(body.usage.inputTokens, 0)) AS BIGINT) AS input_tokens,
       CAST(sum(coalesce(body.usage.outputTokens, 0)) AS BIGINT) AS output_tokens,
       count(*) FILTER (WHERE coalesce(body.stopReason, body.output.message.stopReason) = 'max_tokens') AS truncated
FROM model_responses GROUP BY ALL
