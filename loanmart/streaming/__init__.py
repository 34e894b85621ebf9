"""Structured Streaming jobs over the provider's arriving files.

All jobs read a folder of raw Parquet deliveries as a file stream with a
declared schema, keep their progress in a checkpoint folder, and can be
stopped and restarted without losing or repeating rows:

* ``stage_mortgage_stream`` appends staged rows and quarantined rejects per
  micro-batch, each batch written to its own folder with overwrite, so a
  replayed batch replaces its own output.
* ``stage_signer_stream`` joins arriving signers with the ids of all staged
  mortgages, and keeps those without one in files until their mortgage arrives.
* ``monthly_activity_stream`` and ``daily_recordings_stream`` keep a log of
  staged loans partitioned by month and, per micro-batch, recompute exactly
  the months the batch touched.  Medians and distinct counts stay exact
  because each affected month is recomputed from all its loans.
"""
