-- Makes room for a period that is loaded again.
DELETE FROM main_entries WHERE "recorded_at" > :after AND "recorded_at" <= :until;
