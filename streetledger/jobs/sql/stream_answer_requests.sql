SELECT request_id, found, total_crimes FROM (${answer_summary_requests})
