"""DataFrame-to-DataFrame operators: codon tables, tokens, counts, syslog records."""
