-- Makes room for a period that is loaded again.
DELETE FROM no_match_entries WHERE "recorded_at" > :after AND "recorded_at" <= :until;
