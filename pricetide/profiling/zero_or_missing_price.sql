SELECT zero_or_missing_price FROM ${acceptance_audit}
