"""Authorization of supplier invoices through the approval service."""
