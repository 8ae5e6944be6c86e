SELECT sale_above_list FROM ${acceptance_audit}
