SELECT total_rows, distinct_keys, surplus_rows FROM ${acceptance_audit}
