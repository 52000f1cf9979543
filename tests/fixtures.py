"""Small hand-made inputs. All rows are invented for the tests."""

from __future__ import annotations

# A 14-row snapshot exercising padding, case, quotes, bad dates, unknown and
# empty statuses, zero and negative durations (made up for the tests).
EDGE_CASE_CSV = '''filename,role,company,salary,application-date,interview-date,end-date,status,source-url
"a01","Analyst","Acme","60000","2024-01-01","","2024-01-05","rejected","https://example.org/1"
" a02 "," Engineer ","Beta ""B"", Ltd","","2024-01-01","2024-01-10","2024-02-04"," Rejected ",""
"a03","Analyst","Acme","65000","2024-01-02","","2024-01-02","rejected",""
"a04","Lead","Core","","2024-01-10","","2024-01-09","rejected",""
"a05","Lead","Core","","tbd","","2024-02-09","rejected",""
"a06","Analyst","Delta","","2024-01-03","","","rejected",""
"a07","Engineer","Écho","70000","2024-04-01","","","waiting"," https://example.org/7 "
"a08","Engineer","Fox","","2024-04-02","2024-05-06","","INTERVIEWING",""
"a09","Analyst","Gulf","","2024-01-02","","2024-03-15","ghosted",""
"a10","Analyst","Hill","","2023-12-25","2024-01-10","","open",""
"a11","Lead","Iris","90000","2024-04-05","","2024-04-30","offer",""
"a12","Lead","Jade","","2024-04-08","","","",""
"a13","Analyst","Kilo","","2024-02-30","","","waiting",""
"a14","Analyst","Lima","","","","","open",""
'''

RAW_COLUMNS = ["filename", "role", "company", "salary", "application_date", "interview_date",
               "end_date", "status", "source_url"]

# A note in the shape of the note template (made up for the tests).
NOTE_ACME = """---
role: Analyst
company: "Acme: Labs"
salary:
application-date: 2024-01-01
interview-date:
end-date: 2024-01-05
status: rejected
tags:
  - example
source-url: https://example.org/1
---
status: this line is body text
"""
