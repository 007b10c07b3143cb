"""Multi-step jobs with durable outputs: compaction, batch refresh, serving and exports."""
