"""The dashboard's star schema: facts built from the reports, plus date and province dimensions."""
