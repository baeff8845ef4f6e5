"""Jobs of ``(spark, base)``: read the raw tables of folder ``base``, apply an operator with
its default parameters and return a lazy DataFrame (jobs that must store a table write it
first and return the stored rows)."""
