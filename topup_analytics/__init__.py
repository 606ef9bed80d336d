"""Analytics over mobile top-up (recharge) order logs, built on Spark.

The log arrives as JSON lines on a message topic or in archived files. The
package parses each line once, keeps the recharge notifications whose
interface call succeeded, quarantines records that cannot become facts,
attaches a province name and reports daily totals, hourly failures by
province, province rankings and volume by minute and hour.

Every transformation is a ``DataFrame -> DataFrame`` function, so the same
code runs in batch jobs and inside Structured Streaming queries.
"""

__version__ = "0.1.0"
