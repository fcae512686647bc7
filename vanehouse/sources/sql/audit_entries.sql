SELECT * FROM ${read_audit_log} WHERE is_readable AND NOT is_repeat
