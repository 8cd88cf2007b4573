SELECT department_id, department FROM dim_department
