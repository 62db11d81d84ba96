"""Data sources: text files and Excel workbooks in the inbox, and the bank's database."""
