SELECT response_id, model_ref,
       CASE WHEN body IS NULL THEN NULL
            ELSE coalesce(array_to_string(list_transform(body.output.message.content,
                                                         lambda x: coalesce(x.text, '')), ''), '') END AS text,
       coalesce(body.usage.inputTokens, 0) AS input_tokens,
       coalesce(body.usage.outputTokens, 0) AS output_tokens,
       coalesce(body.stopReason, body.output.message.stopReason) AS stop_reason,
       error IS NOT NULL AS failed
FROM model_responses
