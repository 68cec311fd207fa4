"""Column expressions shared by the jobs: cleaning, date parsing, money and CSV fields."""
