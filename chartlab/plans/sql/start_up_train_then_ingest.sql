-- The chart table after training on the stored rows and ingesting the topic on top of them.
SELECT origin, own_seq AS seq, chart_id, position, title, streams FROM ${application_table}
