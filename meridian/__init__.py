"""meridian: scenario-risk and shipment-event analytics on Apache Spark.

Two families of composable DataFrame operators:

* portfolio risk: revalue a portfolio of instruments under a table of
  market-shock scenarios, compound the daily returns per scenario and derive
  value-at-risk, expected shortfall, Sharpe ratios and outcome probabilities;
* shipment events: decode and validate raw topic messages, normalize their
  status, keep the latest state per shipment and turn it into RDF triples and
  Turtle documents, in batch or with Structured Streaming.

Every operator is built from Spark's own expressions, so Catalyst plans and
optimizes the whole chain; the caller owns the SparkSession.
"""

__version__ = "0.1.0"
