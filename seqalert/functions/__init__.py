"""Column expressions: codon tokens, syslog fields and severities, text formats."""
