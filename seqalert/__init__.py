"""seqalert: Spark jobs for DNA codon counting and syslog alerting.

Two families of line-oriented data are handled with DataFrame and Structured
Streaming transforms built from Spark's own functions:

* FASTA sequence lines are cut into codons in three reading frames, translated
  through a codon table and counted per amino acid (``seqalert.plans.sequences``).
* Syslog records from Kafka topics or rotated log files are filtered by
  severity and published as JSON alerts (``seqalert.plans.syslog``,
  ``seqalert.streaming``).
"""

__version__ = "0.1.0"
