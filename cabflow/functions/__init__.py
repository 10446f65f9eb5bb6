"""Column expressions used across the jobs, built from Spark's own functions so
they stay inside whole-stage code generation; and ``avro``, the codec for framed
Avro records that the streaming jobs run over Arrow batches on the executors."""
