"""Store supply data: merchandise hierarchy, receipts and inventory."""
