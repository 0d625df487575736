"""valuelens: customer-value analytics on Spark.

Audits and cleans a customer snapshot, derives recency / frequency / monetary
(RFM) measures, scores customers into value tiers, clusters them with k-means,
profiles churn risk and spending trends from the payment log, and produces the
figures behind a customer-value report -- all as DataFrame operations that stay
distributed from input to report.

Layout:

* ``functions``  -- column-level rules (trimming, date parsing, money, scores)
* ``operators``  -- DataFrame -> DataFrame steps (cleaning, RFM, clustering, reports)
* ``sources``    -- table, CSV and catalog readers and writers
* ``streaming``  -- Structured Streaming jobs over the payment log and extracts
* ``plans``      -- runnable jobs taking ``(spark, data_dir)``
"""

from valuelens.config import ChurnRules, PaymentRules, RfmRules, SegmentRules

__all__ = ["ChurnRules", "PaymentRules", "RfmRules", "SegmentRules"]
__version__ = "0.1.0"
