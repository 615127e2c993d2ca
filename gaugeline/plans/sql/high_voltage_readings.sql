-- Parquet statistics leave NaN out, so it is named lest the scan skip it.
SELECT datetime, machine_id, volt FROM telemetry WHERE volt > 200 OR isnan(volt)
